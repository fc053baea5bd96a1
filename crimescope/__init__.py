"""crimescope: police incident feeds on Spark.

Reads the monthly street and outcomes feeds, takes each row's district from the
name of the file it came in, reconciles the two feeds into one ``crimes`` table
and reports on it. Every function takes and returns DataFrames (or paths); the
caller owns the SparkSession. The work runs as Spark plans: no rows pass through
the Python process.
"""

__version__ = "0.1.0"
