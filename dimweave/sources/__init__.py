"""Readers for the change log, the broker topic, the rule table and the stored inputs."""
