"""Workout and meal plans: prompts, model answers, validation, audit and follow-up."""
