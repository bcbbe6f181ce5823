"""The catalogue's layers: bronze parsing, the silver model, gold tables, model checks and stage jobs."""
