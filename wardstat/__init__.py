"""wardstat: patient-survey warehouse jobs on Apache Spark.

Quarterly CSV drops of one row per facility and survey measure are loaded into an
append-only landing table, cleaned into staging views (latest hospitals, classified
measures, latest typed responses), built into marts (a geography dimension, a type-2
hospital history and a one-row-per-hospital scorecard) and checked with data-quality
assertions. Every step is a DataFrame-to-DataFrame function, so Catalyst plans each
job as a whole.
"""

__version__ = "0.1.0"
