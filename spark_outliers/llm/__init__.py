"""Operators that turn raw text, pages, vectors and chats into training data.

Each module holds one operator and the job that applies it to the tables of a data folder.
"""
