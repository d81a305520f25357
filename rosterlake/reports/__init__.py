"""Payroll, headcount and feed reports."""
