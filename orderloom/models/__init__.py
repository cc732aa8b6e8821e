"""Model-based alternatives to the rule-based churn, lifetime value and segmentation logic."""
