"""Column expressions shared by the operators."""

from tablewright.functions.missing import is_missing, is_present, present_value
from tablewright.functions.dates import parse_calendar_date

__all__ = ["is_missing", "is_present", "present_value", "parse_calendar_date"]
