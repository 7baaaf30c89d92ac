"""Test suite for quotelytics."""
