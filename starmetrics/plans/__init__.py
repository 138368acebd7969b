"""Warehouse builds, load checks, star reports and metric views."""
