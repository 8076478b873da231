"""kopek: balance reporting and text-drop processing on Spark DataFrames.

The library holds three batch jobs and the operators they are built from:

* a bank balance report that joins customers, accounts, contract export
  files and each account's latest balance, adds ledger totals and writes
  five-line text records sorted by name (:mod:`kopek.jobs.balance_report`);
* a tag-frequency count over HTML pages (:mod:`kopek.jobs.tag_frequency`);
* a packer that turns many small text files into one Parquet table
  (:mod:`kopek.jobs.file_packing`).

Everything is expressed with the DataFrame API so that Catalyst plans it and
the work is spread over the cluster; the caller owns the ``SparkSession``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
