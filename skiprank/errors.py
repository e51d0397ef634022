"""Exceptions that jobs raise for expected failures."""


class InputError(ValueError):
    """An input is missing, lacks a required column, or is otherwise invalid for the job."""
