"""Test suite for thermotill."""
