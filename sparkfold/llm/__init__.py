"""Operators that prepare text corpora and chats for training language models."""
