"""Models for role and attrition prediction, peer clustering, forecasts and projections."""
