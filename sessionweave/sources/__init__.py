"""Reading and writing the job's data: table folders, landing CSV files, the sessions table, the ledger."""
