"""Securities position accounting on Spark.

Daily position ledgers with average cost and P&L, cash-transfer and
restricted-balance loads, a merged derivative and spot position table, and
reconciliation against external statements, each as DataFrame jobs over the
back office's feeds.
"""
