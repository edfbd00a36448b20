"""Reports over stored readings and messages. Input weather readings are expected as stored, in Kelvin."""
