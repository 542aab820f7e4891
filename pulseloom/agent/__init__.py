"""The coaching agent: features, rewards, scaling, value estimates and policies."""
