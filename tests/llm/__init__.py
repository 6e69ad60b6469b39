"""Tests for the text operators. All documents, URLs and chats are synthetic."""
