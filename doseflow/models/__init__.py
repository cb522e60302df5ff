"""Models for imputation, risk scoring, forecasting, clustering, anomalies and record linkage."""
