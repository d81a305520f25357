"""Runnable jobs: each reads from storage, applies a plan and overwrites or appends to an output."""
