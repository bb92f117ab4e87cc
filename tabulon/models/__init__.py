"""Classifiers, nearest neighbours, kernel SVM, soft voting, validation and tuning."""
