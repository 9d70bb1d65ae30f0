"""Training and inference for the three classifiers. Examples stay on the executors; only aggregates are collected."""
