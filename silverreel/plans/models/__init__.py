"""Statistical models of revenue, genres, market segments and hiring."""
