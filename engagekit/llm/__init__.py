"""Operators for preparing text corpora: cleaning, near-duplicate and repeated-passage
removal, decontamination, tokenising, archives and page extraction.

Each operator module takes DataFrames and column names; ``queries`` applies every
operator to the tables of one folder. Words are runs of anything but ASCII white
space, which is what ``bytes.split()`` yields on UTF-8 text.
"""
