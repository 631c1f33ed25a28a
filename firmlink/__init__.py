"""firmlink: company record linkage on Spark.

Prepares a bank's client master and a company registry, enriches clients from
stored directory pages, links the two by exact identifiers and by name
similarity, and keeps a history of matches and a ledger of failed attempts.
"""

from firmlink.tasks import ship_with_tasks

ship_with_tasks(__name__)

__all__ = ["params"]
