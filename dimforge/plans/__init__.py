"""Warehouse builds (distinct, per-row, first-seen), marts, checks, audits and staged-row steps."""
