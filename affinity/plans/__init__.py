"""End-to-end jobs composed from the operators, with reference SQL for their tests."""
