"""Reading and writing: catalog tables, text and CSV files, JDBC and document stores."""
