"""Models trained on the votes. Spark aggregates the votes into counts and does all the scoring."""
