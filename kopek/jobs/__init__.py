"""The batch jobs: balance report, customer statements, tag frequency, file packing and the word index."""
from kopek.jobs.customer_statements import run_customer_statements
from kopek.jobs.file_packing import run_file_packing
from kopek.jobs.tag_frequency import run_tag_frequency
from kopek.jobs.word_index import run_word_index

__all__ = [
    "run_customer_statements",
    "run_file_packing",
    "run_tag_frequency",
    "run_word_index",
]
