"""Column expressions shared by the cleaning, the reports and the streams."""

from tripyard.functions.labels import calendar_date, month_name, provider_name

__all__ = ["calendar_date", "month_name", "provider_name"]
