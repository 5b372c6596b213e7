"""The star schema: its dimensions, fact table, refresh, reports and audit."""
