"""Operators that prepare text corpora for language-model training:
decontamination, near-duplicate detection, repeated-text removal, licence and
personal-data scans, sharding, URL filtering, sequence packing, token files, a
quality classifier, lexical search and centroid clusters."""
