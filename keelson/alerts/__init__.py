"""Speed-loss readings from onboard monitors, and the alerts they trigger."""
