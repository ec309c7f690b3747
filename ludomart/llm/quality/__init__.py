"""A text quality classifier trained on trusted (positive) and unlabelled documents."""
