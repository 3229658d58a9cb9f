"""Workforce analytics over monthly personnel-registry dumps, on Apache Spark."""

from cadre.career import IT_ANALYSTS, Career

__all__ = ["IT_ANALYSTS", "Career"]
