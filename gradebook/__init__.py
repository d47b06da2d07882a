"""Assessment analytics on Spark.

Class reports, mark sheets, directories, audits and validated change batches
over a college's internal-assessment marks database, computed for every class
at once with DataFrame operations.
"""

from gradebook.scheme import DEFAULT, Scheme
from gradebook.sources.tables import Database, read_changes, read_tables

__all__ = ["DEFAULT", "Database", "Scheme", "read_changes", "read_tables"]
