"""Predictive models: training data selection, feature engineering and model fitting."""
