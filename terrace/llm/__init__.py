"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator with a general interface: license scans,
removal of repeated passages, token counts, deduplicated WARC archives,
statistical quality rules, a near-copy join, benchmark decontamination,
mixing sources to target weights, fuzzy line deduplication and URL filters.
``queries`` applies each of them to the tables of a folder.
"""
