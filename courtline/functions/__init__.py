"""Column expressions used across the jobs; all run inside whole-stage codegen."""

from courtline.functions.box import (fantasy_points, game_date, game_type, is_starter,
                                     minutes_format_ok, seconds_played)
from courtline.functions.calendar import date_parts

__all__ = ["game_date", "game_type", "is_starter", "minutes_format_ok",
           "date_parts"]
