"""Compute exact token counts without running the tokenizer on most of the text."""
