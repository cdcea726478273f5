"""Models trained on the audit history to infer risks, likely values, volume baselines and rules."""
