"""User profiles and recent activity, used as coaching inputs."""
