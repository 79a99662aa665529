"""Jobs for failed-login alerts, attack detection, and joining logins to page views."""
