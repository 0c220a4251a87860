"""The reports, one function of (spark, folder of landing tables) each, and their reference SQL."""
