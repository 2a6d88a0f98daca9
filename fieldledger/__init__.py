"""fieldledger: Spark jobs for public US crop and livestock insurance data.

The library turns landed program files (business detail, cause-of-loss text,
livestock sales and rate snapshots, actuarial text tables, XML price feeds,
reinsurance spreadsheets and crawled listing pages) into typed tables, and
answers the usual questions over them: business summaries and roll-ups,
reconciled county yield histories, dated snapshot selection and reshaped
reinsurance reports.

Every operator takes and returns a DataFrame, so plans stay lazy and Catalyst
can push filters and projections down to the Parquet scans.
"""

__version__ = "0.1.0"
