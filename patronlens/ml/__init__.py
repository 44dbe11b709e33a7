"""Models for segmentation, anomaly detection, recommendations and churn prediction.

All randomness is derived from hashes of customer ids, so results are deterministic regardless of
partitioning or task retries.
"""
