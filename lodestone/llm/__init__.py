"""Operators for preparing language-model training data: de-duplication, scans, classifiers, mixing."""
