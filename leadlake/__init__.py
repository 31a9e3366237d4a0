"""Lead consolidation and sales-funnel analytics on Spark."""
