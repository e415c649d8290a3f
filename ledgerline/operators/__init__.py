"""Reports, audits and analyses over the model's tables."""
