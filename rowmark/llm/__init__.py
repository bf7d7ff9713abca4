"""Training data preparation for language models, from web archives to packed sequences.

Every operator takes an ordinary DataFrame. Operators that add columns replace any input column of
the same name, and pass all other columns through regardless of their names.
"""

import sys

from pyspark import cloudpickle

from rowmark.llm.cotraining import classify_quality
from rowmark.llm.language import fit_languages, identify_languages
from rowmark.llm.licenses import scan_licenses
from rowmark.llm.mixing import mix_sources, source_rates
from rowmark.llm.neighbours import nearest_neighbours
from rowmark.llm.ngram_scores import score_texts
from rowmark.llm.packing import pack_documents
from rowmark.llm.quality_rules import QualityRules, apply_quality_rules
from rowmark.llm.simhash import drop_near_duplicates, near_duplicate_groups
from rowmark.llm.warc import (
    describe_records,
    page_records,
    read_archive,
    read_warc_files,
    write_archive,
    write_warc_files,
)

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "QualityRules",
    "apply_quality_rules",
    "classify_quality",
    "describe_records",
    "drop_near_duplicates",
    "fit_languages",
    "identify_languages",
    "mix_sources",
    "near_duplicate_groups",
    "nearest_neighbours",
    "pack_documents",
    "page_records",
    "read_archive",
    "read_warc_files",
    "scan_licenses",
    "score_texts",
    "source_rates",
    "write_archive",
    "write_warc_files",
]
