"""Preparation of text corpora for training language models.

Each module holds one operator on plain DataFrames: language
identification, sequence packing, piece segmentation, repeated passages,
document fingerprints, nearest vectors, toxic passages, personal data, web
archives and near-duplicate texts. `jobs` applies them to a folder of tables.
"""
