"""Operators for preparing text corpora: quality rules, duplicate removal,
benchmark decontamination, secret scanning, scoring, packing, web archives and
URL filtering.  Nothing else in the library imports this subpackage."""
