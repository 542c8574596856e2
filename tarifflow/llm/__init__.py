"""Operators that turn raw text, web pages, vectors and chat logs into model training data.

Every operator takes DataFrames and returns DataFrames. Python code runs in Arrow batches inside
tasks; a null text counts as an empty one throughout, and extra columns of the input are ignored
unless an operator says that it keeps them.
"""
