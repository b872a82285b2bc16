"""billforge: monthly usage billing and chargeback as Spark DataFrame jobs.

Metered usage lines go in; a closed billing month comes out: each line's owner
and billability, ordered discounts spent with exact decimal arithmetic, two
ledgers carried from month to month, the monthly reports and per-PI statements.
"""

__version__ = "0.1.0"
