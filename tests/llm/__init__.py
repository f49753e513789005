"""Tests for the text operators. All texts are synthetic or come from the sample datasets."""
