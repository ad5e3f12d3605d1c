"""Tests for the text operators. All texts, pages, chats and credentials are synthetic."""
