"""fraudmart: a Spark-native daily card-fraud warehouse.

Three dated feeds (card transactions, a full terminal snapshot, a month-to-date
passport blacklist) are checked and loaded into day-partitioned and versioned
tables; four fraud rules run over the loaded days and feed a cumulative report.

Layers:

* ``fraudmart.functions`` - column expressions (parsing, normalising, naming).
* ``fraudmart.sources``   - landing-folder listing checks and the file readers.
* ``fraudmart.operators`` - DataFrame -> DataFrame building blocks: transaction
  cleaning and de-duplication, snapshot history (SCD1/SCD2), owner and terminal
  lookups, per-card sequences, the fraud rules and the report.
* ``fraudmart.plans``     - the replay-safe daily jobs and a catalogue of named
  queries over a folder of raw tables.
* ``fraudmart.streaming`` - file-arrival streaming loads and live alerts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
