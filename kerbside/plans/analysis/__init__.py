"""The standard analysis: unpivoting, cleaning, four summaries, eight chart tables and a report."""
