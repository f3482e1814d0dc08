"""Operators for preparing text corpora: cleaning, matching, mixing, sharding and archives."""
