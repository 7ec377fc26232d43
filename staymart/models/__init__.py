"""Price models: features, training, cross-validation and explanation."""
