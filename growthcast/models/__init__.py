"""Distributed regressors and classifiers, and the forecaster that wraps them."""
