"""Generic DataFrame operators with no shop-specific logic.

All of them preserve parallelism under heavy key skew.
"""
