"""Business rules for parsing, validating and filtering feed rows."""

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Rules:
    """Settings shared by staging, validation and reporting.

    Attributes:
        missing_time: Default timestamp, in epoch seconds, for rows that arrive without one. If
            ``None``, the timestamp stays null and the row fails validation.
        lottery_time_unit: Unit of the lottery feed's epoch column. It is never inferred from a
            value's magnitude, so supplier errors are surfaced rather than masked.
        calendar_start: Start of the time dimension in epoch seconds (2018-01-01 12:00 UTC).
            Earlier facts are stored but excluded from date-based reports.
        email_pattern: Regular expression that a customer's email address must fully match.
        ticket_separator: Separator between the two parts of an instant game's ticket ID.
    """

    missing_time: int | None = 0
    lottery_time_unit: Literal["ms", "s"] = "ms"
    calendar_start: int = 1514808000
    email_pattern: str = r"[a-z0-9]+[._]?[a-z0-9]+@\w+\.\w{2,3}"
    ticket_separator: str = ""


DEFAULT_RULES = Rules()
