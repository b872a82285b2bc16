"""Sinks: report files, published copies, statement documents."""
