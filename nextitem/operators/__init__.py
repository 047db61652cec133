"""DataFrame -> DataFrame operators of the recommender and its audits."""
