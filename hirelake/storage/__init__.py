"""Writers for the lake, the marts and the event log, all safe to retry after an interruption."""
