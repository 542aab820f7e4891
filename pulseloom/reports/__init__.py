"""The weekly summary and its downstream reports: advice, cards, trends and HTML pages."""
