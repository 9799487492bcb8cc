SELECT * FROM caucuses
